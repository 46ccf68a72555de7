"""Corpus preparation for language-model training: filtering, de-duplication,
personal data, tokens, packing, sharding and nearest neighbours."""
