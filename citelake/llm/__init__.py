"""Operators that prepare text for training language models.

Each module holds one operator with a general interface (``DataFrame -> DataFrame``);
``queries`` applies them to the tables of a data folder. Words are maximal runs of
characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""
