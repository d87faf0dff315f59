SELECT MatchId, BetType, HomeId, AwayId, HtHomeScore, HtAwayScore, FinalHomeScore, FinalAwayScore,
       EventDate, KickOffTime, LeagueId, SportId, FirstOddsId, LastOddsId, FirstOdds1, LastOdds1,
       FirstOdds2, LastOdds2, FirstCom1, FirstCom2, FirstComx, LastCom1, LastCom2, LastComx,
       Winlost_SGD, TurnOver_SGD, ModifiedOn
FROM h2h_base
