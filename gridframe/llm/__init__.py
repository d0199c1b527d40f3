"""Operators that prepare a text corpus for training language models.

Every operator takes `docs`, a DataFrame with a bigint `doc_id` and a string `text`. Unless its
docstring says otherwise:

- null text is treated as empty, and long text is never truncated;
- invalid UTF-8 bytes are treated as U+FFFD in character-level operations;
- `doc_id` may be null or duplicated, and every input row gets its own result;
- other columns are ignored or passed through unchanged, regardless of their names;
- empty input produces an empty result with the usual schema.

Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor only requires
rerunning its active tasks. Nothing else in gridframe imports this package.
"""
