"""Readers for paper corpora, revision feeds, raw JSON deliveries and labels."""
