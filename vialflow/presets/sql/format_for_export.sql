${report_cells}
