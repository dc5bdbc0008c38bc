"""cinerank: a Spark-native collaborative-filtering and ratings-analytics library.

It loads a movie catalogue and a ratings log, cleans and deduplicates them,
summarises them, trains and tunes Alternating Least Squares (ALS) factor
models, scores user-movie pairs and produces top-N lists of unrated movies.
Everything is expressed as DataFrame plans so Catalyst and AQE choose the
physical strategy; Python runs inside tasks only where arrays of factors are
multiplied in blocks.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
