"""Readers: raw tables, landing-folder selection and the CSV, XML and JSON batch parsers."""
