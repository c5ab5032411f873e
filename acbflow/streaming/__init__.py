"""Structured Streaming jobs that keep stored tables current as export files arrive.

Sources are folders of Parquet files read with ``readStream`` and fixed schemas.
Each micro-batch is applied with ``foreachBatch`` as a keyed upsert into the
table store: only rows whose keys the batch touches are recomputed, and every
stored table is replaced by publishing a new version. A batch id already
recorded in the store is skipped, so a restart from the streaming checkpoint
neither loses nor repeats rows. No watermark is used: a line exported months
after its time still revises the rows it belongs to.
"""
