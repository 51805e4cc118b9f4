"""Corpus preparation: filters, duplicate removal, tokenising, scoring and sharding of text documents."""
