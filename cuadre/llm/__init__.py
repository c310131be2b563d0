"""Operators that turn a raw text corpus into training data for language models.

| Module | Purpose |
| --- | --- |
| `quality` | score documents with a supervised quality classifier |
| `simhash` | cluster and remove near-duplicates |
| `decontamination` | find and remove documents that overlap with a benchmark |
| `secrets` | find and redact credentials |
| `licenses` | label documents by their license notices |
| `language_model` | score documents with an n-gram model of the corpus |
| `neighbours` | run nearest-neighbour search over embeddings |
| `lexical_search` | rank documents for text queries by BM25 |
| `infilling` | rearrange texts for fill-in-the-middle training |
| `bpe` | encode texts as token ids and decode them |
| `best_fit` | pack documents into fixed-length sequences |
| `token_records` | write token ids to record files and read them with random access |
| `warc`, `capture_index` | archive web pages and fetch them by URL |
| `queries` | run each operator on a directory of tables |

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
