"""folderflow: Spark jobs that ingest folders of experiment files.

The library treats a laboratory file share as tables: a listing of every
watched root, the bytes of small files, periodic folder observations, a
session ledger with its change log, copy outcomes, a file log, the
object-store listing and saved manifests. Every step of ingestion
(discovery, completion detection, manifests, duplicate checks, ledger
maintenance, publishing, archiving) is a DataFrame operation over all
sessions at once, in batch or Structured Streaming form.
"""

__all__ = ["schemas", "session"]
