"""DataFrame-to-DataFrame transformations. Operators take column names as arguments and do not depend on storage paths.

Most reports need only one of two small summary tables: moments (``moments``) or value counts (``frequencies``). Both
use map-side aggregation, so skew (such as a class or site that holds a third of the table) adds no cost, and one scan
can feed many reports.
"""
