"""Jobs composed from the operators: loads, reports and analyses."""
