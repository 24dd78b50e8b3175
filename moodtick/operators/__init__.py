"""DataFrame -> DataFrame operators: routing, daily measures, calendar, history,
sentiment, outcomes and metrics."""
