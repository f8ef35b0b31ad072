"""Jobs that prepare text for training language models.

Each module holds one operator over DataFrames of documents or web pages; ``queries``
applies them to whole tables under a data folder. Texts are handled as UTF-8 bytes
inside Arrow batches or by native expressions, and every intermediate table is written
to the cluster's shared folder, so a lost executor costs only the tasks it ran.
"""
