"""Readers of the CRM objects, saved API pages, table specs, object descriptions, text files and paged APIs."""
