"""Preparing text for language-model training: filtering, near duplicates,
decontamination, chat formatting, packing and archiving, as Spark jobs.

One module per operator; :mod:`kandis.llm.jobs` applies each with its production
parameters to a tables folder.
"""
