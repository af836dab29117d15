"""Views, reports, audits, bulk changes and lifecycle rules over ``Tables``.

Every operator takes the bundle of claims tables (plus its parameters) and
returns a lazy DataFrame.  Several classic views and reports are defined in
a way that differs from what their names suggest (they sum over joined rows,
merge years, or rank counts instead of rates); they are kept exactly as
defined, and a ``*_corrected`` or separately named sibling gives the intended
answer.  Both docstrings say which is which.
"""
