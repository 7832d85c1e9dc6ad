"""Pipeline stages and jobs that transform raw tables into the cleaned, feature and final layers."""
