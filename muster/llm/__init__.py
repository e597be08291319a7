"""Operators that prepare a text corpus for training language models.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Unless an operator documents
otherwise, these rules apply:

* Texts are never truncated. Null text is treated as empty, and invalid UTF-8 bytes are replaced
  with U+FFFD.
* Operators that add columns keep every row, including duplicates, and overwrite input columns that
  share a name with an output column. No other input column affects the result.
* Operators keyed by document id deduplicate on ``doc_id``, keeping the row with the
  lexicographically greatest text. Rows with a null id are dropped.
* Search items, URLs and conversation turns follow similar rules; see their modules.
* Empty input returns an empty result with the usual schema.
"""
