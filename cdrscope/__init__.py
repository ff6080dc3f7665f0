"""cdrscope: subscriber features from telecom call records, built on Spark.

The package turns raw call detail records into per-subscriber features:
how many location clusters and weekly behaviour patterns a subscriber has,
whether each movement step is physically plausible, app-usage profiles from
ad-exchange logs, and staff/non-staff classifiers built on those features.

Layout:
    functions/  column expressions (text checks, time parsing, distances)
    operators/  DataFrame -> DataFrame building blocks (filters, weekly
                profiles, movement steps, sessions, k-means, reports)
    sources/    readers and writers (CSV delivery files, typed load,
                seed labels, ad request log)
    plans/      end-to-end jobs composed from the operators
    streaming/  Structured Streaming versions of the ingest and feature jobs
"""

__version__ = "0.1.0"
