"""End-to-end catalogue jobs composed from the operators."""
