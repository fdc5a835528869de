"""Preparation of training text: filters, de-duplication, mixing, packing and archives."""
