"""Structured Streaming jobs that keep tag counts, checkpoint metrics and the
current-document table up to date as files arrive. Progress lives in the query's
checkpoint folder and every sink write is idempotent per micro-batch, so a
restart neither loses nor repeats input."""
