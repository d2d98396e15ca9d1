"""Structured Streaming jobs that keep roster tables up to date as rows and files arrive.

Districts can resend old rows at any time, so no job sets a watermark and late data is never dropped. State therefore
grows with the number of distinct keys in a school year; use the RocksDB state store on a cluster.
"""
