"""Jobs that prepare text for language-model training: scoring, filtering, deduplication,
decontamination, tokenization and packing.

Every job reads the text tables of one folder (``documents``, ``pages``, ``benchmark``,
``labels``); its operator takes any DataFrame with the columns it names.
"""
