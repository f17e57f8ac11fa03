"""corvid: ratings, co-appearance graph and rack inventory analytics as Spark DataFrame jobs.

Layout:
  sources/    readers for tables, text logs, CSV catalogues, zip archives and JSON request bodies
  sinks/      JSON-lines, text and nested-document writers
  functions/  column-level helpers (time text, term matching, token parsing, JSON typing)
  operators/  DataFrame -> DataFrame operators (the reusable library)
  plans/      named jobs that read a table folder and run one operator pipeline
  streaming/  Structured Streaming jobs over the request and rating logs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
