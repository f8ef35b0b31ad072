"""The main text of web pages, without what sites put around it.

Boosted trees judge every block element of a page from its place in the tree. The tree is
then read from the top: an element's own evidence is combined with that of the elements
inside it, and one that is turned down takes everything inside it along, so no text is
kept from a dropped part and no article is dropped around kept paragraphs.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.boosting import BoostedTrees
from stationlab.llm.page_layouts import example_page
from stationlab.llm.page_tree import LOOSE, Page, describe, read_page

TRAINING_PAGES = 600


def train(pages: int = TRAINING_PAGES, seed: int = 0) -> BoostedTrees:
    """Trees fitted to ``pages`` example pages."""
    rng = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        source, unwanted = example_page(rng)
        # Elements are numbered in page order, so the number that starts before a place in
        # the source tells which ones lie in an unwanted part.
        page = read_page(source)
        wanted = np.ones(len(page.tag))
        for a, b in unwanted:
            wanted[len(read_page(source[:a]).tag) : len(read_page(source[:b]).tag)] = 0
        rows.append(describe(page)[1:])
        labels.append(wanted[1:])
    return BoostedTrees().fit(np.concatenate(rows), np.concatenate(labels))


def kept_elements(page: Page, evidence: np.ndarray) -> np.ndarray:
    """Which elements belong to the main text. An element's evidence is its own log-odds and
    the mean of its children's combined evidence, weighed by their text, and half the evidence
    of the element around it; it is kept if the sum is positive and the element around it is
    kept. The page itself always is."""
    n = len(page.tag)
    weight = np.full(n, 1e-3)
    for node, text in page.blocks:
        weight[node] += len(text)
    inside, inner = np.zeros(n), np.zeros(n)
    combined = evidence.astype(float)
    for i in range(n - 1, 0, -1):
        if inner[i]:
            combined[i] += inside[i] / inner[i]
        up = page.parent[i]
        weight[up] += weight[i]
        inside[up] += weight[i] * combined[i]
        inner[up] += weight[i]
    combined[0] = 0
    kept = np.ones(n, bool)
    for i in range(1, n):
        combined[i] += combined[page.parent[i]] / 2
        kept[i] = combined[i] > 0 and kept[page.parent[i]]
    return kept


def extract(sources: list[str], model: BoostedTrees) -> list[str]:
    """The main text of each page: its blocks in page order, one to a line."""
    pages = [read_page(s) for s in sources]
    described = [describe(p) for p in pages]
    evidence = model.log_odds(np.concatenate(described)) if pages else np.empty(0)
    texts, at = [], 0
    for page, rows in zip(pages, described):
        kept = kept_elements(page, evidence[at : at + len(rows)])
        at += len(rows)
        if set(page.tag[1:]) <= {LOOSE}:
            kept[:] = True
        texts.append("\n".join(text for node, text in page.blocks if kept[node]))
    return texts


def main_texts(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """``pages`` without ``html`` and with ``text``: the main text of every whole page.

    Null and empty pages, and pages with nothing but menus and the like, have an empty text.
    A page without any block element is all text. Each run of text that stands directly in
    the page's body is judged like an element. Repeated rows stay."""
    shared = pages.sparkSession.sparkContext.broadcast(model or train())
    plain = pages.drop("text").withColumn("html", F.coalesce("html", F.lit("")))
    at = plain.columns.index("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [n if i != at else "text" for i, n in enumerate(batch.schema.names)]
            columns = list(batch.columns)
            columns[at] = pa.array(extract(batch.column(at).to_pylist(), shared.value), pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return plain.mapInArrow(run, plain.withColumnRenamed("html", "text").schema)
