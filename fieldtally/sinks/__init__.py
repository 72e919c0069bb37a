"""Writers: report CSV files, versioned tables and spreadsheet workbooks."""
