"""Composed jobs: the promise-fact load and the entry points built on it."""
