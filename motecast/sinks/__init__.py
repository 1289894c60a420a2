"""Fault-tolerant table and export writers that neither lose nor duplicate data when interrupted."""
