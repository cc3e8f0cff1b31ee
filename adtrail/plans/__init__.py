"""The marts and reports, each a function from DataFrames to a DataFrame.

Modules:

* ``attribution``: which paid click gets credit (last paid click, first paid
  click, per-lead touch, linear split).
* ``marts``: funnel, per-platform daily spend and the campaign cost mart.
* ``reports``: the marketing dashboard's tables built on the marts.
* ``analysis``: period, campaign, cohort and timing analyses.
* ``stored_marts``: both marts as stored tables that reports read.
* ``journeys``: landing pages, return visits and channel paths.
* ``audience``: campaigns that reach the same people.
* ``by_visitor``: attribution, purchase counts and disclosure from visits stored by visitor.
* ``erasure``: removal of visitors from stored tables and marts.
* ``traffic``: visit and visitor statistics straight from the visit log.
* ``quality``: data-quality checks and explanations of what the marts drop.
* ``approximate``: sketch-based estimates for very large inputs.
* ``propensity``: a purchase-propensity score for every lead.
* ``dashboard``: the end-to-end refresh that writes every table.

Modules also hold reference SQL (upper-case ``*_SQL`` constants) stating the
same results for an independent engine over tables named ``sessions``,
``leads``, ``vk_ads`` and ``ya_ads``; the test suite compares the two.
"""
