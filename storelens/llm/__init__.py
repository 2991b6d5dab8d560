"""Preparation of language-model training data: language, quality, duplicates, licences,
benchmark overlap, page text, URL rules, fingerprints, sharding, packing, token alignment and
whitened embeddings."""
