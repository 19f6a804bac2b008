"""Whole jobs over a feed folder.

A feed folder holds the Parquet tables ``party_feed``, ``cause_code_list`` and
``vehicle_code_list``.  Every job here takes ``(spark, folder)`` plus optional
keyword parameters and returns the DataFrame answering one question; jobs that
store files also take an output folder (see :mod:`crashlens.plans.outputs`).
"""
