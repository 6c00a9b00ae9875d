"""The trip warehouse composed from the generic operators.

``trip_schema`` declares the domain; ``bronze``, ``silver`` and ``gold`` hold
the models as pure DataFrame functions; ``reports`` the analyses; ``checks``
the declared data checks; ``warehouse`` the storage-backed loads and
incremental builds; ``jobs`` one entry point per published query.
"""
