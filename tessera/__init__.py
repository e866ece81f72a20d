"""tessera: Spark jobs for commerce click streams and an exam-question corpus.

Subpackages:
  sources    readers and writers for the input tables, JSON lines and keyed stores
  functions  column expressions (text folding, tokenising, JSON checks)
  operators  reusable DataFrame building blocks (counter increases, top-k, keyed merge)
  plans      the batch jobs, one module per domain
  streaming  Structured Streaming jobs
"""

__all__ = ["session"]
