"""stationlab: Spark jobs over a daily weather-station archive.

The package turns raw observation deliveries and fixed-width station metadata into
typed tables, a station dimension, data-quality audits and climate summaries. Every
job is a lazy DataFrame plan, so Catalyst prunes columns, pushes filters into the
scan and picks join strategies; the caller decides when to run it.

Layout:
    functions   column expressions (parsing, distances, exact rounding)
    sources     table loaders, fixed-width parsers, file catalogs, CSV sinks
    operators   DataFrame -> DataFrame building blocks
    plans       the named jobs, each taking (spark, data_dir)
    streaming   Structured Streaming jobs over arriving observation files
"""

__version__ = "0.1.0"
