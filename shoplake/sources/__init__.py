"""Readers for the shop tables, CSV exports and the product-details feed."""
