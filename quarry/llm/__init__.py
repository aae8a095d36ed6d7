"""Preparation of text corpora for language-model training, one operator per module.

* ``near_duplicates`` - weighted MinHash classes of near-identical documents
* ``repeated_text``   - removal of word passages that already stand earlier in the corpus
* ``contamination``   - benchmark passages inside training documents
* ``licenses``        - licence notices in source and text files
* ``byte_bpe``        - byte-level BPE encoding and decoding
* ``personal_data``   - spans of personal data and their masking
* ``toxicity``        - calibrated toxicity scores
* ``web_archive``     - WARC writing and verified reading
* ``quality``         - text rules with per-source verdicts
* ``url_filter``      - URL rules and exact list membership
* ``vector_codes``    - short codes for embeddings
* ``shards``          - shards of equal size in bytes
* ``periodic_runs``   - stretches of text that repeat a few words over and over

Operators take DataFrames. ``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Tasks get these functions with the job, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
