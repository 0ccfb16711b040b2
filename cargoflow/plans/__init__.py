"""Business logic: loading, cleaning, analyses, views, dashboards, model, insights, tracking and jobs."""
