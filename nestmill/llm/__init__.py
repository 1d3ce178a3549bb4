"""Preparation of text corpora for language-model training.

=====================  =========================================================
``main_text``          web page article extraction using per-host templates
``quality``            text statistics and a decision list learned from them
``language``           a calibrated language classifier
``jaccard``            near-duplicate pairs and clusters
``repeats``            removal of long repeated passages
``cross_entropy``      target-domain scoring by cross-entropy difference
``inner_products``     exact top-k vector search
``sentence_pieces``    SentencePiece encoding and decoding
``token_counts``       token counting without producing token ids
``packing``            packing of documents into training sequences
=====================  =========================================================

Documents are rows with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
Operators that add columns overwrite any with the same name and leave the rest unchanged.
"""
