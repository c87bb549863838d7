"""Pipelines over the study's feeds and the jobs built on them.

:mod:`geopanel.plans.panel` builds the four cell-year grids and the merged panel;
:mod:`geopanel.plans.context` shares the materialised panel between jobs of one session; the other
modules hold one function per job, each taking ``(spark, root)`` with ``root`` the folder of tables.
"""
