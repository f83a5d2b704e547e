"""Parsers for individual values in formats that Spark can't read natively: HTML, XBRL and ZIP.

They only convert markup into rows. Business logic belongs in the operators.
"""
