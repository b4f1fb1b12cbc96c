"""Corpus preparation for language-model training: filtering, near and exact
duplicate removal, benchmark decontamination, chat formatting, tokenisation and
packing. Nothing else in the library imports this package."""
