"""Preparation of language-model training data: filters, near duplicates, decontamination, tokens, shards.

Every module holds one operator as functions from DataFrames to DataFrames; ``queries``
applies each operator to whole tables. Nothing outside this subpackage imports it.
"""
