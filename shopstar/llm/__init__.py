"""Jobs that prepare text corpora for language-model training.

Each module holds one operator with its own interface and, at its end, a query function
taking (spark, folder of tables).  Nothing outside this package imports it.
"""
