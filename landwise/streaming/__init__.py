"""Structured Streaming jobs over a landing folder of text files or a feed
folder of Parquet files.  Every sink is written per micro-batch id with
overwrite semantics, so a batch replayed after a restart replaces its own
earlier output: with the checkpoint, each input line lands exactly once."""
