"""Preparation of text corpora for language-model training, as Spark jobs.

One module per operator: ``warc`` (dictionary-compressed web archives),
``chat`` (conversations from event logs), ``substrings`` (exact repeated
passages), ``quality`` (rule and n-gram filters), ``licenses`` (licence
notices), ``packing`` (fixed-length training windows), ``byte_bpe`` (token ids
and back), ``minhash`` and ``simhash`` (near copies), ``records`` (token files), ``exact`` (copies of whole texts),
``repetitions`` (loops), ``negatives`` (hard negatives).
``jobs`` applies them to the tables of a data folder.
"""
