"""Operators that turn a crawled text corpus into training data, each one a DataFrame in and a DataFrame out."""
