"""Exact reports on the silver table: trends, suppliers, prices and hierarchies."""
