"""Readers, parsers and writers: table scans, fixed-width files, file catalogs and
CSV exports."""
