"""Sketches and samples that give approximate results without shuffling the ledger."""
