"""Batch operators implemented as DataFrame transformations.

*Points* have a unique ``point_id`` and finite double coordinates ``x`` and ``y``. *Items* have a unique
``seq``, which defines their arrival order, and a non-null ``item``. Operators that accept ``by`` group by
those columns and process each group independently. Null is a valid grouping key.
"""
