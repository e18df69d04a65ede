-- uses: matching_master
SELECT *, unnest(['tercil', 'quartil', 'quintil']) AS cut, unnest([treat_tercil, treat_quartil, treat_quintil]) AS arm
FROM matching_master
