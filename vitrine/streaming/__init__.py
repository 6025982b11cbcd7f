"""Structured Streaming forms of the dump load, the enrichment callback and two monitors.

Each job reads Parquet files arriving in a landing folder, processes them in
micro-batches with progress saved under a checkpoint folder, and writes what each
micro-batch produces to its own epoch folder. A replayed micro-batch overwrites its
own folder, so a restart from the saved progress neither loses nor doubles rows.
The current table is the base table combined with every epoch, in an order-free
way, so the split into micro-batches and the arrival order do not matter.
"""
