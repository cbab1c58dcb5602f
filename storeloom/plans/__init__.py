"""Warehouse jobs by layer: bronze, silver, gold, marts, checks and analyses."""
