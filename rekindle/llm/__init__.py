"""Operators that prepare a text corpus for training a language model. The rest of the library does not use them.

| Module | Purpose |
|---|---|
| `licenses` | detects licence statements |
| `token_counts` | counts tokens using a unigram vocabulary |
| `toxicity` | trains and applies a toxicity severity model |
| `simhash` | groups near-duplicate texts |
| `search` | runs exact maximum inner product search |
| `packing` | packs tokenized examples into training sequences |
| `embedding_dedup` | groups near-duplicate vectors |
| `mixing` | upsamples and downsamples documents to match source weights |
| `pii` | redacts personal data and the context words that reveal it |
| `substrings` | removes passages duplicated from earlier documents |
| `sharding` | shuffles a corpus into shards of equal length |
| `vector_codes` | quantizes vectors to one byte per subvector |
| `filter_audit` | counts removals for every filter ordering |

Documents have an integer `doc_id` and a `text`; embeddings have an integer `vec_id` and an `embedding` array.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
