"""Preparation of text corpora for training language models.

Each module holds one operator, mostly on a table of documents (``doc_id``, ``text``, ...):

``bpe``                byte-level BPE encoding and decoding
``line_templates``     removal of lines whose template recurs across documents
``near_duplicates``    groups of documents with similar word shingles
``packing``            documents packed into fixed-length token sequences
``url_filter``         allow or block verdicts for page addresses
``toxicity``           toxicity scores from a learned, weighted lexicon
``line_quality``       quality rules and per-source line frequency
``repeated_passages``  long passages that stand in more than one place
``language``           language identification by cross-parsing
``exact_duplicates``   groups of documents with identical texts
``fingerprints``       groups of documents with close SimHash fingerprints
``hard_negatives``     rows of another label that score nearly as high as a positive
``alignment``          how the tokens of two vocabularies line up

``jobs`` applies them to the tables of a folder.
"""
