"""Runnable jobs: each reads the tables of one data folder and returns a DataFrame.

``staging``    cleaning the raw log and the checks around it
``warehouse``  building, auditing, refreshing and extending the star schema
``reports``    duration reports over the published star
``analytics``  percentiles, outliers, teams, effects, sampling and prediction
"""
