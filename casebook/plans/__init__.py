"""The analyses of each study as DataFrame -> DataFrame functions.

``loyalty``, ``delivery``, ``flights``, ``investigation`` and ``indicators``
hold the analyses; each ``*_sql`` module holds plain SQL statements of the
same results, used to check them.
"""
