"""Retail jobs for customers, products and orders: loading, updates, order placement and reporting."""
