"""Incremental maintenance of the cleaned tables as export files arrive."""
