"""The jobs: trips, fixtures and trending videos, each a plain function over DataFrames."""
