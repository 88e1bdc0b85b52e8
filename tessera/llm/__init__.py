"""Operators for preparing language-model training data: quality, language, reputation and rule
filters, near-duplicate and benchmark-leak detection, personal data and secrets, tokenizing and
preference formatting. Each module holds one operator and the job that runs it over a table folder.

Every operator reads only the columns it names, so other columns of its input never clash with
its own, and takes null text as empty text."""
