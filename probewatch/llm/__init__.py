"""Jobs that prepare text for language-model training: filtering, de-duplication,
tokenisation, packing and training-order output.

Every job takes a ``documents`` DataFrame (``doc_id``, ``text`` and any further
columns) and returns a DataFrame. ``queries`` applies the jobs to stored tables.
"""
