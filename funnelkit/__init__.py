"""funnelkit: conversion-funnel analytics for a subscription product on Spark.

The package cleans raw user, event, session and payment exports and computes
signup-to-paid funnels, segment conversion, engagement, activation and revenue
reconciliation as lazy DataFrame operators.

Layout:
    functions/  column expressions (parsing, text normalisation, rounding, money)
    sources/    table readers and writers with declared schemas
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs and per-report entry points taking (spark, data_dir)
    streaming/  incremental versions of the cleaning, funnel and ledger jobs
"""

__version__ = "0.1.0"
