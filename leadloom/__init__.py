"""leadloom: sales-lead analytics as Spark DataFrame jobs.

Landed responses (map extracts, place searches, job search pages, business web
pages) become one scored, de-duplicated table of leads; opt-outs, templates,
edits and delivery receipts are merged into it; outreach is planned within daily
quotas; and the funnel is reported, in batch and with Structured Streaming.

Layout:
  functions/  column expressions shared by every job (phones, text, dates, emails)
  sources/    readers that turn landed responses and uploads into raw leads
  operators/  DataFrame -> DataFrame operators over the lead tables
  plans/      jobs of (spark, data_dir) that read the tables and run operators
  streaming/  Structured Streaming versions of the recurring jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
