"""Corpus preparation for language-model training: operators over document,
page and vector tables, and the jobs that apply them to whole tables."""
