"""commentlab: label, featurize, model and monitor annotated user comments on Spark.

The package turns a table of comments with annotator scores into training labels,
hashed word-count features, tuned logistic-regression and random-forest models and
evaluation reports. Every step is a Spark DataFrame or Spark ML operation, so the
same code runs on a laptop and on a large cluster.

Layout:
    functions/  column expressions (validity, labels, hashing to [0, 1), text)
    operators/  DataFrame -> DataFrame steps (cleaning, sampling, features, metrics)
    sources/    table readers and the CSV export parser
    plans/      end-to-end jobs (prepare, experiments, reports, scoring, analytics)
    streaming/  incremental versions of ingest, preparation, scoring and counts
"""

__version__ = "0.1.0"
