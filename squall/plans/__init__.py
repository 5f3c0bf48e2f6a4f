"""Ready-made queries: each takes (spark, data_dir, ...) and returns a DataFrame.

`data_dir` is a folder holding one Parquet dataset per table
(`predictions.parquet`, `reading_messages.parquet`, `cities.parquet`, ...).

* `dashboard` - panels over the stored predictions: filters, headline
  figures, distributions, per-city and per-location views, top alerts,
  trends, escalations and table-quality reports.
* `readings` - raw reading messages: parsing and quarantine, volume and
  lateness, weather windows, expected-curve residuals, sensor health.
* `classification` - lexicon and model classification of alert texts.
* `messages` - alert and classifier-output topics: replays, output rules,
  end-to-end latency.
* `tables` - the predictions table as a table: catalog scan, republishing,
  compaction.
* `streams` - the streaming jobs drained over a stored topic and read back.
"""
