"""Preparing a text corpus for model training: filtering, deduplication, scoring and packing.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies every operator to a folder of tables with production parameters.
"""
